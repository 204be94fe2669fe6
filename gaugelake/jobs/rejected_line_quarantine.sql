SELECT file_id, line_no, folder, line_text,
       CASE WHEN obs_date IS NULL THEN 'bad_date'
            WHEN q_flag IS NOT NULL THEN 'failed_qc'
            WHEN value IS NULL THEN 'no_value'
            WHEN NOT is_tracked THEN 'untracked_element'
            ELSE 'wrong_month' END AS reason
FROM landed WHERE NOT (is_clean AND in_own_folder)
