"""Traffic reports: volume by site, page and source."""
