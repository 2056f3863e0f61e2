"""End-to-end jobs to install, resume and tear down a masked database, and to refresh individual releases."""
