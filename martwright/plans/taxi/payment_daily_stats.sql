-- uses: plans/taxi/pinned_trips
SELECT
    if(payment_type BETWEEN 1 AND 6,
       ['credit_card', 'cash', 'no_charge', 'dispute', 'unknown', 'voided'][payment_type],
       'other') AS payment_type,
    day,
    count(*) AS trips,
    round(sum(amount), 2)::DECIMAL(14, 2) AS total_amount
FROM pinned_trips
GROUP BY ALL
