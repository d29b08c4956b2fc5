SELECT x.account_id, x.date, x.sales_cash AS cash_sold, x.bank_deposit AS deposited,
       x.cd + x.sales_cash
         - CASE WHEN x.bank_deposit > 0 THEN x.cd
                ELSE coalesce((SELECT z.cd FROM l_cash z WHERE z.account_id = x.account_id AND z.date = x.p), 0) END
         AS cash_on_hand
FROM l_prev_dep x
