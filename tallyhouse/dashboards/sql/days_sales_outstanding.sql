SELECT
    2025 AS fiscal_year,
    coalesce(sum(balance) FILTER (account_type = 'asset_receivable'), 0)::DECIMAL(26, 2) AS receivable,
    coalesce(sum(-balance) FILTER (account_type = 'income' AND year(doc_date) = 2025), 0)::DECIMAL(26, 2) AS income,
    coalesce(sum(balance) FILTER (account_type = 'expense_direct_cost' AND year(doc_date) = 2025), 0)::DECIMAL(26, 2)
        AS cogs,
    round(receivable * 365 / nullif(income - cogs, 0))::BIGINT AS dso_days
FROM report_line
WHERE model = 'ledger' AND state = 'posted' AND year(doc_date) <= 2025
