"""Feed monitoring: file routing, arrival delays and differences between deliveries."""
