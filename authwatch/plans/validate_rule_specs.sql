-- Every rule spec with its validity: both parameters present and >= 1.
SELECT rule_id, rule, threshold, window_seconds, enabled,
       coalesce(threshold >= 1 AND window_seconds >= 1, false) AS valid
FROM rule_specs
