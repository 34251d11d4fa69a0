"""The customer holdout set, excluded from training and reserved for model evaluation."""

# Surrogate keys are hashes, so this selects a deterministic, pseudo-random 25% of customers.
IS_HELD_OUT = "customer_sk < '4'"
