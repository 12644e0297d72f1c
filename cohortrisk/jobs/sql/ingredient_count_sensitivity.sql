WITH counted AS (
    SELECT primaryid, count(DISTINCT nullif(trim(piece, ' '), '')) AS n
    FROM drug_values
    LEFT JOIN standard_spellings ON raw_name = coalesce(prod_ai, drugname),
         unnest(string_split(coalesce(standard_name, ''), ',')) AS pieces (piece)
    GROUP BY primaryid
)
SELECT polypharmacy_risk,
       CASE WHEN n <= 4 THEN 'Low' WHEN n <= 8 THEN 'Moderate' ELSE 'High' END AS ingredient_risk,
       count(*) AS n_reports, sum(num_drugs)::BIGINT AS n_tokens, sum(n)::BIGINT AS n_ingredients
FROM merged_reports JOIN counted USING (primaryid)
GROUP BY ALL
