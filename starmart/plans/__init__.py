"""Star schema model definitions, the generic build job, and the marketplace sales star schema."""
