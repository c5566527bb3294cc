SELECT * FROM {{verdicts ledger}}
