"""Fitting, evaluating, storing and applying one regression model per meter type."""
