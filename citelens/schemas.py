"""Declared columns and types of the input tables and of the outputs."""

from __future__ import annotations

# Raw input tables: column -> declared Spark type, in table order.
ARTICLES = {
    "arxiv_id": "string",
    "doi": "string",
    "srcid": "string",
    "preprint_date": "string",
    "publication_date": "string",
    "preprint_days": "double",
    "pre_publication_n_cit": "bigint",
    "post_publication_n_cit": "bigint",
}

CITATIONS = {
    "arxiv_id": "string",
    "doi": "string",
    "date": "string",
    "cit_day": "bigint",
    "cit": "bigint",
}

# The thirteen author columns the analysis keeps, in this order.
AUTHOR_COLUMNS = {
    "doi_code": "string",
    "author_seq": "bigint",
    "cluster_id": "bigint",
    "full_name": "string",
    "gender": "string",
    "orcid": "string",
    "affiliation_seq": "bigint",
    "affiliation_organization_enhanced_seq": "bigint",
    "organization_enhanced_id": "bigint",
    "organization_enhanced": "string",
    "country": "string",
    "is_industry": "bigint",
    "collaboration_type_no": "bigint",
}

IMPACT = {
    "pub_set_no1": "bigint",
    "p": "double",
    "mcs": "double",
}

TABLES = {
    "articles": ARTICLES,
    "citations": CITATIONS,
    "authorships": AUTHOR_COLUMNS,
    "impact_full": IMPACT,
    "impact_frac": IMPACT,
}

# Output column order of the first-year citation table.
ARTICLE_CITATION_COLUMNS = [
    "arxiv_id",
    "doi",
    "postprint_citations_1styear",
    "preprint_date",
    "publication_date",
    "preprint_citations_1styear",
]

# Author columns carried into the article links, after renaming.
LINK_AUTHOR_COLUMNS = [
    "doi",
    "cluster_id",
    "gender",
    "institution",
    "country",
    "affiliation_seq",
    "affiliation_organization_enhanced_seq",
    "organization_enhanced_id",
]

# Columns of an article link: author columns, then the article's.
LINK_COLUMNS = LINK_AUTHOR_COLUMNS + [
    "arxiv_id",
    "postprint_citations_1styear",
    "preprint_date",
    "publication_date",
    "preprint_citations_1styear",
]
