-- Each event with the smallest id among the events of its user.
SELECT event_id + 1 AS id, user_id::VARCHAR AS value,
    min(event_id + 1) OVER (PARTITION BY user_id) AS first_id
FROM events
