-- published_doi_list: reference result in DuckDB SQL over the raw input tables.
SELECT DISTINCT lower(doi) AS doi FROM articles
