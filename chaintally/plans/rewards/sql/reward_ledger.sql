SELECT * FROM classic_ledger
