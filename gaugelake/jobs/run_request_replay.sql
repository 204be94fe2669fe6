-- Takes the requests one at a time. `loads` lists the processed ones so far, the latest first.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
           printf('landing/%04d/%02d/', run_year, run_month) AS folder
    FROM run_requests
),
seen AS (
    SELECT *, (SELECT max(delivery) FROM landing_lines l
               WHERE l.folder = r.folder AND l.arrived_at <= r.requested_at) AS delivery
    FROM requests r
),
offers AS MATERIALIZED (
    SELECT *, (SELECT count(*) FROM landed l
               WHERE l.folder = s.folder AND l.delivery = s.delivery
                 AND l.arrived_at <= s.requested_at AND is_clean AND in_own_folder) AS offered
    FROM seen s
),
replay AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS request_id, NULL::VARCHAR AS outcome,
           0::BIGINT AS rows_written, 0::BIGINT AS silver_rows,
           []::STRUCT(folder VARCHAR, row_count BIGINT)[] AS loads
    UNION ALL
    SELECT turn, request_id, decision, if(decision = 'processed', offered, 0),
           silver_rows + if(decision = 'processed', offered - stored, 0),
           if(decision = 'processed', [{'folder': folder, 'row_count': offered}] || loads, loads)
    FROM (
        SELECT o.turn, o.request_id, o.folder, o.offered, p.silver_rows, p.loads,
               coalesce(list_filter(p.loads, lambda l: l.folder = o.folder)[1].row_count, 0)
                   AS stored,
               CASE WHEN run_year IS NULL OR run_month IS NULL OR run_month NOT BETWEEN 1 AND 12
                        THEN 'invalid'
                    WHEN stored > 0 AND reprocess IS NOT TRUE THEN 'skipped'
                    WHEN delivery IS NULL THEN 'no_input'
                    ELSE 'processed' END AS decision
        FROM replay p JOIN offers o ON o.turn = p.turn + 1
    )
)
SELECT request_id, outcome, rows_written, silver_rows FROM replay WHERE turn > 0
