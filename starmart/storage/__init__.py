"""Write tables and reports to shared storage, and keep stored tables up to date."""
