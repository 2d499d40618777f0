SELECT strip(Industry) AS Industry, strip(Type) AS Type, tier AS account_tier, count(*) AS accounts,
    sum(revenue) AS annual_revenue, count(*) FILTER (full_billing) AS complete_billing,
    count(*) FILTER (full_shipping) AS complete_shipping
FROM accounts GROUP BY ALL
