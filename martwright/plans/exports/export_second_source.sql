SELECT
    coalesce(c_mktsegment, 'other') AS segment,
    o_orderdate::DATE AS day,
    count(*) AS order_count,
    round(
        sum(if(isfinite(o_totalprice), o_totalprice, 0)::VARCHAR::DECIMAL(28, 9)), 2
    )::DECIMAL(24, 2) AS revenue
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderdate IS NOT NULL
GROUP BY ALL
