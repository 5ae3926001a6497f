SELECT raw_curie, curie, count(curie) OVER (PARTITION BY curie) AS n_spellings
FROM (SELECT raw_curie, substr(raw_curie, length(synonym) + 2) AS rest,
             prefix || ':' || if(starts_with(rest, embedded_prefix), substr(rest, length(embedded_prefix) + 1), rest)
                 AS curie
      FROM (SELECT DISTINCT lower(db) || ':' || id AS raw_curie FROM lexicon)
      LEFT JOIN curie_prefixes ON synonym = split_part(raw_curie, ':', 1))
