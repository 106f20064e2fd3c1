"""The delay-model table and the gradient-boosted delay model."""
