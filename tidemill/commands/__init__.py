"""CLI commands that run the jobs with given paths and options; :mod:`tidemill.cli` builds its parser from them."""
