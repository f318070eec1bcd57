"""The shop model built from the operators, its reports and ready-made jobs."""
