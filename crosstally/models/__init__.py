"""Models trained on ledger data: typical prices, outcome probabilities and associations between gaps."""
