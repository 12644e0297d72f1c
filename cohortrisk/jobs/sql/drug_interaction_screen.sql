WITH held AS (
    SELECT DISTINCT primaryid, has_event, token FROM report_tokens WHERE token != ''
), drugs AS (
    SELECT token, count(*) AS n, count(*) FILTER (has_event) AS events FROM held GROUP BY token
), everything AS (
    SELECT count(*) AS n, count(*) FILTER (has_event) AS events FROM merged_reports
), pairs AS (
    SELECT a.token AS token_a, b.token AS token_b, count(*) AS n_reports,
           count(*) FILTER (a.has_event) AS n_events
    FROM held AS a JOIN held AS b ON a.primaryid = b.primaryid AND a.token < b.token
    GROUP BY ALL
    HAVING n_reports >= 3
), rates AS (
    SELECT pairs.*, n_events / n_reports AS rate_both,
           (a.events - n_events) / nullif(a.n - n_reports, 0) AS rate_a_only,
           (b.events - n_events) / nullif(b.n - n_reports, 0) AS rate_b_only,
           (everything.events - a.events - b.events + n_events)
               / nullif(everything.n - a.n - b.n + n_reports, 0) AS rate_neither,
           (rate_both - rate_a_only) - (rate_b_only - rate_neither) AS excess
    FROM pairs JOIN drugs AS a ON a.token = token_a JOIN drugs AS b ON b.token = token_b, everything
)
SELECT * EXCLUDE excess, if(abs(excess) <= 1e-12, 0, excess) AS excess_rate FROM rates
