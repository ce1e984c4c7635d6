"""The store's reports and jobs, one function per report."""
