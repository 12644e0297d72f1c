WITH pieces AS (
    SELECT field, trim(piece, ' ') AS name, count(*) AS n
    FROM (SELECT unnest(['drugname', 'prod_ai']) AS field, unnest([drugname, prod_ai]) AS raw_name
          FROM drug_values)
    JOIN standard_spellings USING (raw_name), unnest(string_split(standard_name, ',')) AS _ (piece)
    WHERE trim(piece, ' ') != ''
    GROUP BY ALL
), tokens AS (
    SELECT name AS token, n AS n_mentions FROM pieces WHERE field = 'drugname'
), known AS (
    SELECT name, n FROM pieces WHERE field = 'prod_ai'
), alike AS MATERIALIZED (
    -- One edit cannot touch both ends of five or more characters.
    SELECT token, name, n FROM tokens JOIN known ON token[:2] = name[:2]
    UNION
    SELECT token, name, n FROM tokens JOIN known ON token[-2:] = name[-2:]
), candidates AS (
    SELECT token, name, n, if(name = token, 'exact', 'leading') AS match_kind, length(name) AS reach
    FROM tokens JOIN known ON token[1] = name[1] AND starts_with(token || ' ', name || ' ')
    UNION ALL
    -- DuckDB's own edit distance counts bytes, so the one edit is spelled out.
    SELECT token, name, n, 'typo', 0 FROM alike
    WHERE length(token) >= 5 AND abs(length(token) - length(name)) <= 1 AND list_bool_or([
        token[:place] = name[:place]
        AND (token[place + 2:] IN (name[place + 1:], name[place + 2:])
             OR token[place + 1:] = name[place + 2:])
        FOR place IN range(length(token) + 1)])
), best AS (
    SELECT token, match_kind, count(*) AS n_candidates,
           first(name ORDER BY n DESC, name) AS ingredient
    FROM (FROM candidates QUALIFY reach = max(reach) OVER (PARTITION BY token))
    GROUP BY ALL
)
SELECT token, n_mentions, coalesce(match_kind, 'unmatched') AS match_kind,
       coalesce(n_candidates, 0) AS n_candidates, ingredient,
       if(ingredient IS NULL, NULL, sum(n_mentions) OVER (PARTITION BY ingredient))
       / sum(n_mentions) OVER () AS ingredient_share
FROM tokens LEFT JOIN best USING (token)
