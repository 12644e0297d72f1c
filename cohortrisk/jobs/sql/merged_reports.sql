WITH best AS (
    SELECT *
    FROM latest_domestic_cases
    WINDOW same_report AS (PARTITION BY primaryid ORDER BY caseversion DESC NULLS LAST, row_id)
    QUALIFY row_number() OVER same_report = 1
)
SELECT *
FROM best
JOIN roll_up_drugs USING (primaryid)
JOIN roll_up_reactions_outcomes USING (primaryid)
