"""The four per-plan reports and the monthly jobs that write them."""
