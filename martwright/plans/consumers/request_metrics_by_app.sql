-- uses: plans/consumers/judged_requests
SELECT
    make_timestamp(epoch_us(requested_at))::DATE AS day,
    app,
    role,
    op,
    count(*) AS requests,
    count(*) FILTER (verdict <> 'allowed') AS denied,
    count(DISTINCT user_id_claim) AS callers
FROM judged_requests
GROUP BY ALL
