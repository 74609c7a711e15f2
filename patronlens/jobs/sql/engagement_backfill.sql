SELECT * EXCLUDE (run) FROM scoring_runs WHERE run = 'month end'
