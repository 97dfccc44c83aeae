-- Product in view per question: own viewed product, else the latest earlier one of the same
-- user (any session) or, for guests, of the same session.  Warranty text is not part of this check.
WITH q AS (
  SELECT DISTINCT * FROM assistant_questions
), o AS (
  SELECT *, CASE WHEN user_id IS NOT NULL THEN 'u' || user_id::VARCHAR ELSE 's' || session_id::VARCHAR END AS owner FROM q
)
SELECT question_id, user_id, session_id,
       last_value(viewed_uniqid IGNORE NULLS) OVER (
         PARTITION BY owner ORDER BY asked_at, question_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS resolved_uniqid
FROM o
