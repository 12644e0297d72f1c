WITH fates AS (
    SELECT versions.quarter_id,
           CASE WHEN versions.status != 'eligible' THEN versions.status
                WHEN place > 1 THEN 'superseded'
                WHEN NOT versions.domestic THEN 'not_domestic'
                WHEN lists.drugname IS NULL THEN 'no_drugs'
                WHEN lists.pt IS NULL THEN 'no_reactions'
                WHEN row_id NOT IN (SELECT row_id FROM merged_reports) THEN 'repeated_report'
                ELSE 'kept' END AS fate
    FROM typed_versions AS versions
    LEFT JOIN ranked_versions USING (row_id)
    LEFT JOIN detail_lists AS lists ON lists.primaryid = versions.primaryid
)
SELECT quarter_id, fate, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY quarter_id) AS share
FROM fates
GROUP BY quarter_id, fate
