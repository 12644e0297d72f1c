SELECT row_id, seqn AS participant_id, rxq050 AS num_presc_taken,
       CASE WHEN rxq050 <= 4 THEN 'Low' WHEN rxq050 BETWEEN 5 AND 8 THEN 'Moderate' ELSE 'High' END
           AS polypharmacy_risk,
       row_number() OVER (PARTITION BY seqn ORDER BY row_id) = 1 AS is_first
FROM survey_rx
WHERE NOT isnan(rxq050)
