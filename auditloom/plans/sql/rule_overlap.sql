-- uses: match_rules_contains
WITH hits AS (
    SELECT event_id, rule_name, priority, count(*) OVER (PARTITION BY rule_name) AS size
    FROM match_rules_contains JOIN rule_catalog USING (rule_name)
)
SELECT
    a.rule_name AS first_rule,
    b.rule_name AS second_rule,
    count(*) AS n_both,
    count(*) / (a.size + b.size - count(*)) AS jaccard,
    count(*) = b.size AS shadowed
FROM hits a JOIN hits b USING (event_id)
WHERE (a.priority, a.rule_name) < (b.priority, b.rule_name)
GROUP BY a.rule_name, b.rule_name, a.size, b.size
