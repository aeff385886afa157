-- uses: rule_catalog
-- One row per rule, group and term.
SELECT rule_name, n_groups, place, unnest(terms) AS term
FROM (
    SELECT
        rule_name, len(term_groups) AS n_groups,
        generate_subscripts(term_groups, 1) AS place, unnest(term_groups) AS terms
    FROM rule_catalog
)
