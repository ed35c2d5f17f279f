-- The rows of the newest run that passes all checks.
SELECT * FROM {input | extracted}
WHERE run_date = (SELECT max(run_date) FROM {input | run_checks} WHERE run_passed)
