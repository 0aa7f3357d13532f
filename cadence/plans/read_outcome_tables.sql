-- Course outcomes with exact repeated rows removed.
SELECT DISTINCT * FROM academic_outcomes
