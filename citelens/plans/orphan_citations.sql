-- orphan_citations: reference result in DuckDB SQL over the raw input tables.
SELECT c.arxiv_id, c.doi, c.date, c.cit_day, c.cit
FROM citations c
WHERE NOT EXISTS (SELECT 1 FROM articles a WHERE lower(a.arxiv_id) = lower(c.arxiv_id))
