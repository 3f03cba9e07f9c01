SELECT * FROM exact_ledger
