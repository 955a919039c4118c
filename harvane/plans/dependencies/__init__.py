"""Third-party dependency reports and graph analyses of sites, hosts and domains."""
