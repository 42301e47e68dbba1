"""Outbound-campaign analytics on Spark.

Lead lists, dial attempts, the raw dialer log, a disposition taxonomy and raw
home-service sales go in; lead funnels, sale attribution, no-sale reasons,
plan and disposition reports, lead-level exports and a dashboard document come
out. Every step is a DataFrame function built from Spark's own expressions, so
Catalyst plans the joins, aggregations and windows and the work spreads over
the cluster.
"""

from leadflow.config import CampaignConfig, DEFAULT_CONFIG

__all__ = ["CampaignConfig", "DEFAULT_CONFIG"]
