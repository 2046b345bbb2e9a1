-- Landed rows of the target (state, county) pairs, exact text match.
SELECT * FROM survey_estimates
WHERE state = '17' AND county IN ('031', '043', '089', '097', '111')
