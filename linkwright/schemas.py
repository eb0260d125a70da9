"""Explicit schemas for every table that the jobs read. Schemas are never inferred, so ids stay strings."""

SCHEMAS = {
    # Current CRM state. `external_id__c` holds the application's id for the record.
    "crm_accounts": "id string, name string, external_id__c string, last_modified timestamp",
    "crm_domains": (
        "id string, name string, organisation__c string, parent_domain__c string, public_suffix__c string, "
        "external_id__c string, last_modified timestamp"
    ),
    # Extracted data. `as_at` is the run timestamp.
    "change_feed": (
        "crm_id string, model string, id string, name string, organisation__c string, "
        "last_modified timestamp, as_at timestamp"
    ),
    "lookup_rows": "id string, crm_id string, model string",
    "landed_files": "file_name string, model string, body string",
    "result_pages": "file_name string, entity string, as_at timestamp, page_no int, body string",
    "crm_answers": "answer_id bigint, instance_id bigint, request string, query_text string, body string",
    # Application tables.
    "app_organisations": "id string, name string, crm_id string",
    "app_domains": "id string, name string, crm_id string, crm_organisation_id string",
    "identity_links": "id bigint, object_id string, content_type_id bigint, crm_id string, batch string",
    "content_types": "id bigint, app_label string, model string",
    # Sync metadata: watermarks and run statistics.
    "sync_marks": "entity string, last_checked string",
    "run_stats": "entity string, as_at_datetime string, records bigint",
}

# Columns with mostly distinct values in every table that has them.
HIGH_CARDINALITY_COLUMNS = ("id", "crm_id", "object_id", "name", "last_modified")
