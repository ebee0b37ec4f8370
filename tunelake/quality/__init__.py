"""Feed validation, star schema audits, and repairs for the issues they detect."""
