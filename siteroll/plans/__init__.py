"""Plan definitions, site selection and per-plan analyses."""
