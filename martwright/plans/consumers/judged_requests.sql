-- Each request once, with its verdict.
-- uses: plans/consumers/authorize_requests
SELECT DISTINCT * FROM api_requests JOIN authorize_requests USING (request_id)
