"""Hunter behaviour models, trained on logs before a cutoff and applied to the period after it."""
