SELECT rule_name, priority, list_transform(
    list_filter([ips, domains, accounts, programs, patterns], lambda terms: terms IS NOT NULL),
    lambda terms: list_sort(list_distinct(terms))
) AS term_groups
FROM watch_rules
WHERE list_contains(sensors, 'csl')
