"""Traffic analysis of captured requests by page, host and resource."""
