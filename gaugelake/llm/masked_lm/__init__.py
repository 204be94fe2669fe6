"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring",
2020), using a small context-window network trained on the corpus itself."""
