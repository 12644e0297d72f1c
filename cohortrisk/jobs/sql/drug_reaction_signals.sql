WITH held AS (
    SELECT DISTINCT primaryid, token FROM report_tokens WHERE token != ''
), reacted AS (
    SELECT DISTINCT primaryid, lower(trim(raw.pt, ' ')) AS pt
    FROM reac_values AS raw JOIN merged_reports USING (primaryid)
    WHERE trim(raw.pt, ' ') != ''
), counted AS (
    SELECT token, pt, count(*) AS n_reports, (SELECT count(*) FROM merged_reports) AS n,
           (SELECT count(*) FROM held AS other WHERE other.token = held.token) AS n_drug_reports,
           (SELECT count(*) FROM reacted AS other WHERE other.pt = reacted.pt) AS n_reaction_reports
    FROM held JOIN reacted USING (primaryid)
    GROUP BY token, pt
    HAVING n_reports >= 3
), cells AS (
    SELECT *, n_reports::DOUBLE AS a,
           n_drug_reports - a AS b, n_reaction_reports - a AS c, n - a - b - c AS d
    FROM counted
)
SELECT token, pt, n_reports, n_drug_reports, n_reaction_reports,
       a * (c + d) / nullif(c * (a + b), 0) AS prr,
       a * d / nullif(b * c, 0) AS ror,
       CASE WHEN b * c * d > 0
            THEN ror * exp(-1.959964 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) END AS ror_low,
       n * greatest(abs(a * d - b * c) - n / 2, 0) ** 2
           / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square,
       coalesce((c = 0 OR prr >= 2) AND chi_square >= 4, false) AS is_signal
FROM cells
