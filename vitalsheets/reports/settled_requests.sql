-- Each run request with its period and the state of both ends.
typed_ends AS (
    SELECT request_id, 'start' AS side, start_text AS typed,
           date_trunc('year', requested_at)::DATE AS fallback FROM report_request
    UNION ALL
    SELECT request_id, 'finish', finish_text, date_trunc('month', requested_at)::DATE - 1
    FROM report_request),
judged_ends AS (
    SELECT request_id, side,
           regexp_matches(typed, '^[0-9]{2}[.-][0-9]{2}[.-]20[0-9]{2}')
               AND typed[1:2] BETWEEN '01' AND '31' AND typed[4:5] BETWEEN '01' AND '12' AS shaped,
           CASE WHEN shaped IS NOT TRUE THEN fallback
                WHEN length(typed) = 10
                THEN try_cast(typed[7:10] || '-' || typed[4:5] || '-' || typed[1:2] AS DATE)
           END AS settled,
           CASE WHEN coalesce(typed, '') = '' THEN 'default' WHEN NOT shaped THEN 'ignored'
                WHEN settled IS NULL THEN 'invalid' ELSE 'given' END AS state
    FROM typed_ends),
requests AS (
    SELECT r.*, s.settled AS period_start, f.settled AS period_finish,
           s.state AS start_state, f.state AS finish_state
    FROM report_request r JOIN judged_ends s USING (request_id) JOIN judged_ends f USING (request_id)
    WHERE s.side = 'start' AND f.side = 'finish')
