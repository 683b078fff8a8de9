"""Jobs that combine operators into the reports and batch runs users schedule."""
