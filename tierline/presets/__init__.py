"""Ready-made dataset specifications (schemas, rules, bins and report parameters)."""
