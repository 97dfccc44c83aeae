WITH asked AS (
    SELECT DISTINCT question_id, channel, CAST(asked_at AS DATE) AS day, trim(input, ' ') AS question
    FROM assistant_questions
    WHERE regexp_matches(input, '[^\s\p{Z}]')
)
SELECT question, channel, day, count(*) AS times_asked,
       CAST(sum(count(*)) OVER (PARTITION BY question) AS BIGINT) AS total_asked
FROM asked
GROUP BY question, channel, day
