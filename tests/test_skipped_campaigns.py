"""Campaigns that cannot be measured: the list agrees with the cohorts, built one by one."""

from __future__ import annotations

from promolift.plans import crm_tables
from promolift.sources.tables import CAMPAIGN_FIELDS, Campaign, load_campaigns, read_table


def test_skipped_and_measured_are_all_campaigns(spark, sf001):
    skipped = {(r["source"], r["campaign_id"]): r for r in crm_tables.skipped_crm_campaigns(spark, sf001).collect()}
    measured = {r["campaign_id"] for r in crm_tables.all_crm_cohorts(spark, sf001).select("campaign_id").distinct().collect()}
    listed = {c for source, c in skipped if source == "promo_campaigns"}
    assert not measured & listed
    assert measured | listed == {c.campaign_id for c in load_campaigns(spark, sf001, "CRM")}
    for row in read_table(spark, sf001, "campaign_requests").where("mechanic = 'CRM'").collect():
        campaign = Campaign(**{f: row[f] if f in row else None for f in CAMPAIGN_FIELDS})
        arms = [r["T"] for r in crm_tables.cohort_of(spark, sf001, campaign).select("T").collect()]
        reason = "empty_cohort" if not arms else "no_treated" if not any(arms) else "no_control" if all(arms) else None
        found = skipped.get(("campaign_requests", campaign.campaign_id))
        assert (found and found["reason"]) == reason, campaign
        assert not found or found["n_cohort"] == len(arms)
