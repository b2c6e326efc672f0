"""Fixed schemas of the raw inputs and of the tables pickwise maintains."""

from __future__ import annotations

from pyspark.sql import types as T

SNAPSHOT = T.MapType(T.StringType(), T.LongType(), True)

RECORD = T.StructType([
    T.StructField("selected_datatype", T.StringType()),
    T.StructField("selected_dataid", T.LongType()),
    T.StructField("display_data", T.StringType()),
    T.StructField("formdata_snapshot", SNAPSHOT),
])

# Raw inputs, one per stored table.
PICKLIST_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("space_key", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LOGINS = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("seen_at", T.TimestampType()),
    T.StructField("header", T.StringType()),
])

FORM_SAVES = T.StructType([
    T.StructField("save_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("form_id", T.LongType()),
    T.StructField("records", T.ArrayType(RECORD)),
])

AUTOCOMPLETE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("space_key", T.StringType()),
    T.StructField("form_id", T.LongType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("form_state", T.StringType()),
])

PREDICTION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("space_key", T.StringType()),
    T.StructField("form_id", T.LongType()),
    T.StructField("trigger_datatype", T.StringType()),
    T.StructField("trigger_dataid", T.LongType()),
    T.StructField("form_state", T.StringType()),
])

BEHAVIOUR_EXPORT = T.StructType([
    T.StructField("userbehaviourid", T.LongType()),
    T.StructField("userid", T.LongType()),
    T.StructField("formid", T.LongType()),
    T.StructField("selecteddatatype", T.StringType()),
    T.StructField("selecteddataid", T.LongType()),
    T.StructField("displaydata", T.StringType()),
    T.StructField("formdata", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

FIELD_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("tab_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("field", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("item_id", T.LongType()),
])

RAW = {
    "picklist_responses": PICKLIST_RESPONSES,
    "logins": LOGINS,
    "form_saves": FORM_SAVES,
    "autocomplete_requests": AUTOCOMPLETE_REQUESTS,
    "prediction_requests": PREDICTION_REQUESTS,
    "behaviour_export": BEHAVIOUR_EXPORT,
    "field_events": FIELD_EVENTS,
}

# Tables pickwise maintains.
HISTORY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("form_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("snapshot", SNAPSHOT),
    T.StructField("use_count", T.LongType()),
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("behaviour_id", T.LongType()),
    T.StructField("last_seq", T.LongType()),
])
HISTORY_KEY = ["user_id", "form_id", "entity", "item_id"]
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

CATALOG = T.StructType([
    T.StructField("catalog_id", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
])
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

SUGGESTION_COLUMNS = ["request_id", "rank", "item_id", "code", "name", "display_text", "is_predicted"]

# Form fields in their canonical order; the first five are on the form.
FORM_FIELDS = ["Activity", "Allocation", "Assignee", "Incharge", "Requester"]
ALL_FIELDS = FORM_FIELDS + ["Task"]

# Picklist service key to the form field it fills (the service configuration).
SOURCE_TO_ENTITY = {
    "requester": "Requester",
    "activity": "Activity",
    "allocation": "Allocation",
    "assignee": "Assignee",
    "incharge": "Incharge",
    "task": "Task",
}

# Picklist item aliases, in the order the service tries them.
ID_ALIASES = ["Id", "id", "PK_Id"]
ID_FALLBACK = "Value"
NAME_ALIASES = ["Name", "name", "Text", "Description"]
