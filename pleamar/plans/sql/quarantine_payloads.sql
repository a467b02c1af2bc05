WITH $responses
SELECT * FROM responses WHERE reason IS NOT NULL
