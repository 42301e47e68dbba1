"""DataFrame-to-DataFrame operators of the campaign reports."""
