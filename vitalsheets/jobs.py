"""Registry of CLI jobs. Each job takes a SparkSession and the path to an extract directory."""

from vitalsheets.indicators.areas import (
    clinic_mortality,
    deaths_by_district,
    facility_tree_deaths,
)
from vitalsheets.indicators.care import hospital_episodes, survival_after_admission
from vitalsheets.indicators.causes import (
    approx_frequent_diagnoses,
    cause_combinations,
    leading_causes,
)
from vitalsheets.indicators.groups import (
    approx_age_quantiles,
    facility_place_summary,
    monthly_group_deaths,
    working_years_lost,
)
from vitalsheets.indicators.hospitals import (
    approx_distinct_patients,
    deaths_after_discharge,
    fatal_outcome_facilities,
    hospital_case_fatality,
)
from vitalsheets.indicators.rates import life_tables, standardised_district_rates
from vitalsheets.indicators.timeliness import reporting_delay_triangle
from vitalsheets.linkage.duplicates import duplicate_person_pairs, person_clusters
from vitalsheets.linkage.probabilistic import probabilistic_person_linkage
from vitalsheets.linkage.replacements import replacement_chains
from vitalsheets.models.cause_coder import cause_code_model
from vitalsheets.models.cause_profiles import cause_profile_clusters
from vitalsheets.models.excess_deaths import weekly_excess_deaths
from vitalsheets.models.place_of_death import hospital_death_model
from vitalsheets.models.underlying_cause import underlying_cause_selection
from vitalsheets.quality.audit import audit_sample
from vitalsheets.quality.catalogues import (
    catalogue_overlap,
    range_boundary_losses,
    stroke_report_scope_diff,
    unlisted_certificates,
)
from vitalsheets.quality.causes import (
    cause_code_cleanup,
    cause_interval_check,
    mixed_cause_slots,
)
from vitalsheets.quality.certificates import (
    age_disagreements,
    certificate_validation,
    merged_certificates,
)
from vitalsheets.quality.links import orphan_references, outcome_reconciliation
from vitalsheets.quality.lists import line_list_fanout, missing_clinic_reasons
from vitalsheets.registry.addresses import address_at_death, address_timeline
from vitalsheets.registry.certificates import (
    alphabetical_death_index,
    cause_pivot,
    diagnosis_group_members,
    population_tags,
)
from vitalsheets.registry.clinics import clinic_at_death
from vitalsheets.registry.pseudonymised import pseudonymised_extract
from vitalsheets.registry.register import certificate_register_merge
from vitalsheets.reports.ad_hoc import (
    condition_text_reports,
    diagnosis_line_list,
    diagnosis_line_list_outcome,
)
from vitalsheets.reports.delivery import report_files_readback
from vitalsheets.reports.forms import (
    corrected_hospital_reports,
    custom_catalogue_reports,
    hospital_reports,
    sorted_line_lists,
    working_age_reports,
)
from vitalsheets.reports.requests import request_periods, request_population_counts
from vitalsheets.reports.run import full_report_run, mapped_source_reports
from vitalsheets.reports.updates import hospital_reports_refresh, report_revisions
from vitalsheets.reports.workbooks import report_workbooks
from vitalsheets.sources.snapshot import source_snapshot_load
from vitalsheets.streaming.cause_table import stream_cause_pivot
from vitalsheets.streaming.coronary_notices import stream_coronary_notices
from vitalsheets.streaming.daily_deaths import stream_daily_deaths
from vitalsheets.streaming.hospital_lists import stream_hospital_reports
from vitalsheets.streaming.overdue import stream_overdue_preliminary

JOBS = (
    hospital_reports,
    working_age_reports,
    full_report_run,
    custom_catalogue_reports,
    mapped_source_reports,
    condition_text_reports,
    report_workbooks,
    report_files_readback,
    hospital_reports_refresh,
    report_revisions,
    sorted_line_lists,
    diagnosis_line_list,
    diagnosis_line_list_outcome,
    request_periods,
    request_population_counts,
    corrected_hospital_reports,
    source_snapshot_load,
    certificate_register_merge,
    pseudonymised_extract,
    cause_pivot,
    address_at_death,
    clinic_at_death,
    population_tags,
    diagnosis_group_members,
    alphabetical_death_index,
    address_timeline,
    certificate_validation,
    orphan_references,
    cause_code_cleanup,
    cause_interval_check,
    stroke_report_scope_diff,
    range_boundary_losses,
    merged_certificates,
    mixed_cause_slots,
    age_disagreements,
    line_list_fanout,
    missing_clinic_reasons,
    catalogue_overlap,
    unlisted_certificates,
    outcome_reconciliation,
    audit_sample,
    fatal_outcome_facilities,
    monthly_group_deaths,
    facility_place_summary,
    leading_causes,
    working_years_lost,
    hospital_case_fatality,
    deaths_after_discharge,
    clinic_mortality,
    deaths_by_district,
    cause_combinations,
    reporting_delay_triangle,
    facility_tree_deaths,
    approx_distinct_patients,
    approx_age_quantiles,
    approx_frequent_diagnoses,
    standardised_district_rates,
    life_tables,
    hospital_episodes,
    survival_after_admission,
    replacement_chains,
    duplicate_person_pairs,
    person_clusters,
    probabilistic_person_linkage,
    underlying_cause_selection,
    cause_code_model,
    hospital_death_model,
    cause_profile_clusters,
    weekly_excess_deaths,
    stream_hospital_reports,
    stream_daily_deaths,
    stream_cause_pivot,
    stream_coronary_notices,
    stream_overdue_preliminary,
)
