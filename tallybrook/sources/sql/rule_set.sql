SELECT * FROM rule_entries WHERE rule_set = <argument> QUALIFY rule_id = min(rule_id) OVER (PARTITION BY term)
