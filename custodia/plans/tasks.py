"""Supervisory review task lists: current task versions enriched with account, activity and representative data.

Every enrichment is keyed by task_id and computed by one aggregation over the activity
feed, so the list itself is a chain of left joins on task_id. Text concatenations are
bounded before they are collected: only the leading pieces that can reach the 4000-character
cut are kept, so a task with a huge activity history never gathers it all in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custodia.functions.columns import is_white, parse_date, ts
from custodia.operators.relational import assign_row_numbers, one_per_key
from custodia.sources.tables import Tables

TEXT_LIMIT = 4000
TENANTS = (1, 3)
SWITCH_SOURCES = ("switch", "customer_switch")
SWITCH_TASK_TYPE = 83
NEW_ACCOUNT_TYPES = (96, 97)
DISPLAY_TEXT_CHARS = 50
AUTO_APPROVED = "Auto Approved"
DEFAULT_APPROVAL = "Reviewed"


def check_tenant(tenant: int) -> int:
    if tenant not in TENANTS:
        raise ValueError(f"unknown tenant {tenant!r}; expected one of {TENANTS}")
    return tenant


def latest_tasks(t: Tables, *columns: str, before=None) -> DataFrame:
    """Each task at its latest version (latest updated_at, then greatest status).

    Returns task_id and ``columns``, or all columns if none are named.

    ``before`` restricts the versions to those updated earlier than that time.
    """
    rt = t["review_tasks"]
    if before is not None:
        rt = rt.filter(F.col("updated_at") < ts(parse_date(before)))
    return one_per_key(rt, ["task_id"], ["updated_at", "status"], columns)


def activity(t: Tables, kind: str) -> DataFrame:
    """Activity rows of one kind with re-sent copies removed (rows equal in activity_id are copies)."""
    return t["task_activity"].filter(F.col("kind") == kind).dropDuplicates(["activity_id"])


def _latest_activity_order() -> Column:
    """Ordering for 'latest': greatest occurred_at with NULL times last, ties by greatest activity_id."""
    return F.struct(F.col("occurred_at").isNotNull(), F.col("occurred_at"), F.col("activity_id"))


def _bounded_join(df: DataFrame, order: list[Column], sep: str, out: str) -> DataFrame:
    """Per task, join ``text`` in ``order`` with ``sep`` and cut to TEXT_LIMIT code points.

    A running offset (window per task) drops every piece that starts past the cut before
    the pieces are collected, so at most ~TEXT_LIMIT/len(sep) short pieces reach one row.
    """
    w = Window.partitionBy("task_id").orderBy(*order)
    piece = F.length("text") + F.lit(len(sep))
    staged = (df.withColumn("_pos", F.row_number().over(w))
              .withColumn("_start", F.coalesce(F.sum(piece).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)))
              .filter(F.col("_start") < TEXT_LIMIT))
    joined = (staged.groupBy("task_id")
              .agg(F.array_sort(F.collect_list(F.struct("_pos", "text"))).alias("_parts"))
              .select("task_id", F.substring(F.array_join(F.transform("_parts", lambda p: p["text"]), sep),
                                             1, TEXT_LIMIT).alias(out)))
    return joined


def _distinct_texts(t: Tables, kind: str, out: str) -> DataFrame:
    texts = activity(t, kind).filter(F.col("text").isNotNull()).select("task_id", "text").distinct()
    return _bounded_join(texts, [F.col("text")], "; ", out)


# ---- enrichments, one row per task ----------------------------------------------------------

def task_communications_frame(t: Tables) -> DataFrame:
    c = activity(t, "communication")
    latest = F.max_by(F.struct("activity_id", "status"), _latest_activity_order())
    return (c.groupBy("task_id")
            .agg(F.count_distinct("activity_id").cast("int").alias("com_count"), latest.alias("_l"))
            .select("task_id", "com_count", F.col("_l.activity_id").alias("communication_id"),
                    F.col("_l.status").alias("com_status")))


def task_high_risk_frame(t: Tables) -> DataFrame:
    return _distinct_texts(t, "risk", "high_risk_conditions").select(
        "task_id", F.lit(True).alias("is_high_risk"), "high_risk_conditions")


def task_coa_reasons_frame(t: Tables) -> DataFrame:
    return _distinct_texts(t, "coa_reason", "reason_for_coa_flag")


def task_notes_frame(t: Tables) -> DataFrame:
    notes = activity(t, "note").filter(F.col("text").isNotNull())
    joined = _bounded_join(notes, [F.col("occurred_at").asc_nulls_last(), F.col("activity_id")], "\n", "notes")
    counts = notes.groupBy("task_id").agg(F.count(F.lit(1)).cast("int").alias("note_count"))
    return joined.join(counts, "task_id")


def task_approvals_frame(t: Tables) -> DataFrame:
    done = latest_tasks(t, "completion_date").filter(F.col("completion_date").isNotNull()).select("task_id")
    return done.join(latest_approvals(t), "task_id", "left").select(
        "task_id", F.when(F.col("_has_approval"), F.col("approval_status"))
        .otherwise(F.lit(DEFAULT_APPROVAL)).alias("approval_status"), "reviewer_name")


def latest_approvals(t: Tables) -> DataFrame:
    a = activity(t, "approval")
    latest = F.max_by(F.struct("status", "actor_name"), _latest_activity_order())
    return a.groupBy("task_id").agg(latest.alias("_l")).select(
        "task_id", F.lit(True).alias("_has_approval"), F.col("_l.status").alias("approval_status"),
        F.col("_l.actor_name").alias("reviewer_name"))


def accounts_by_house_number(t: Tables) -> DataFrame:
    """One account per house account number: latest updated_at, then greatest account_id."""
    acc = t["accounts"].filter(F.col("house_account_no").isNotNull())
    pick = F.max_by(F.struct("account_id", "holder", "tax_id", "birth_date", "group_id", "account_name"),
                    F.struct("updated_at", "account_id"))
    return acc.groupBy(F.col("house_account_no").alias("_hno")).agg(pick.alias("_a"))


def with_account_holders(tasks: DataFrame, t: Tables) -> DataFrame:
    j = tasks.join(accounts_by_house_number(t), tasks["account_number"] == F.col("_hno"), "left")
    h = F.col("_a.holder")
    names = [F.get(h["names"], i).alias(f"name{i + 1}") for i in range(6)]
    return j.select(tasks["*"], *names,
                    h["street1"].alias("street_address1"), h["street2"].alias("street_address2"),
                    h["city"].alias("city"), h["state"].alias("state"), h["zip"].alias("zip"),
                    h["phone"].alias("client_phone"), h["is_ssn"].alias("is_ssn"),
                    F.col("_a.tax_id").alias("tax_id"), F.col("_a.birth_date").alias("birth_date"),
                    F.col("_a.group_id").alias("group_id"), F.col("_a.account_id").alias("customer_account_id"),
                    F.col("_a.account_name").alias("account_name"))


def task_account_holders_frame(t: Tables) -> DataFrame:
    return with_account_holders(latest_tasks(t, "account_number"), t).select(
        "task_id", "name1", "name2", "name3", "name4", "name5", "name6", "street_address1", "street_address2",
        "city", "state", "zip", "client_phone", "tax_id", "birth_date", "is_ssn")


def task_group_info_frame(t: Tables) -> DataFrame:
    return with_account_holders(latest_tasks(t, "account_number"), t).select(
        "task_id", "group_id", "customer_account_id", "account_name")


def requires_approval(high_risk: Column, use_risk: bool = True) -> Column:
    flag = F.col("type_requires_approval") == F.lit(True)
    if use_risk:
        flag = flag | F.coalesce(high_risk, F.lit(False))
    return F.coalesce(flag, F.lit(False))


def task_requires_approval_frame(t: Tables, use_risk: bool = True) -> DataFrame:
    open_ = latest_tasks(t, "completion_date", "type_requires_approval").filter(F.col("completion_date").isNull())
    risk = task_high_risk_frame(t).select("task_id", "is_high_risk")
    return open_.join(risk, "task_id", "left").select(
        "task_id", requires_approval(F.col("is_high_risk"), use_risk).alias("requires_approval"))


def data_missing() -> Column:
    return is_white("account_number") | is_white("client_name") | is_white("rep_id") | is_white("branch_id")


def task_data_missing_frame(t: Tables) -> DataFrame:
    return latest_tasks(t, "account_number", "client_name", "rep_id", "branch_id").select("task_id", data_missing().alias("data_missing"))


def with_supervisor_backfill(tasks: DataFrame, t: Tables) -> DataFrame:
    """Missing supervisors take the manager of the task's representative (one level only).

    reps has a fixed size, so the manager lookup is broadcast.
    """
    reps = t["reps"].select(F.col("rep_id").alias("_r_id"), F.col("manager_id").alias("_r_manager"))
    j = tasks.join(F.broadcast(reps), tasks["rep_id"] == F.col("_r_id"), "left")
    own_ok = F.col("supervisor_rep_id").isNotNull() & (F.length(F.trim("supervisor_rep_id")) > 0)
    return (j.withColumn("backfilled", ~own_ok & F.col("_r_manager").isNotNull())
            .withColumn("supervisor_rep_id", F.when(own_ok, F.col("supervisor_rep_id")).otherwise(F.col("_r_manager")))
            .drop("_r_id", "_r_manager"))


def supervisor_backfill_frame(t: Tables) -> DataFrame:
    return with_supervisor_backfill(latest_tasks(t, "rep_id", "supervisor_rep_id"), t).select(
        "task_id", "supervisor_rep_id", "backfilled")


def auto_approval(high_risk: Column) -> Column:
    cat = F.col("task_category")
    hit = ((cat == "ADVISORY") & ~F.coalesce(high_risk, F.lit(False))) | (cat == "OBA")
    return F.when(hit, F.lit(AUTO_APPROVED))


def auto_approval_frame(t: Tables) -> DataFrame:
    open_ = latest_tasks(t, "completion_date", "tenant_id", "task_category").filter(
        F.col("completion_date").isNull() & (F.col("tenant_id") == 1))
    risk = task_high_risk_frame(t).select("task_id", "is_high_risk")
    return open_.join(risk, "task_id", "left").select("task_id",
                                                      auto_approval(F.col("is_high_risk")).alias("approval_status"))


def communication_sync_frame(t: Tables) -> DataFrame:
    """Communications of auto-approved tasks with their status after closing the open ones."""
    approved = auto_approval_frame(t).filter(F.col("approval_status") == AUTO_APPROVED).select("task_id")
    c = activity(t, "communication").join(approved, "task_id", "left_semi")
    new = F.when(F.col("status") == "Open", F.lit("Closed")).otherwise(F.col("status"))
    return c.select("activity_id", "task_id", F.col("status").alias("old_status"), new.alias("new_status"),
                    (F.col("status") == "Open").alias("changed")).withColumn(
        "changed", F.coalesce(F.col("changed"), F.lit(False)))


def with_new_account_patch(tasks: DataFrame, t: Tables, types=NEW_ACCOUNT_TYPES) -> DataFrame:
    """New-account tasks take a missing account number and client name from the opened account."""
    acc = t["accounts"].groupBy(F.col("account_id").alias("_n_id")).agg(
        F.max_by(F.struct("house_account_no", "account_title"), F.struct("updated_at", "location_code")).alias("_n"))
    j = tasks.join(acc, (tasks["account_id"] == F.col("_n_id")) & tasks["task_type_id"].isin(*types), "left")
    return (j.withColumn("account_number", F.coalesce(F.col("account_number"), F.col("_n.house_account_no")))
            .withColumn("client_name", F.coalesce(F.col("client_name"), F.col("_n.account_title")))
            .drop("_n_id", "_n"))


def new_account_patch_frame(t: Tables, types=NEW_ACCOUNT_TYPES) -> DataFrame:
    tasks = latest_tasks(t, "task_type_id", "account_id", "account_number", "client_name").filter(
        F.col("task_type_id").isin(*types))
    return with_new_account_patch(tasks, t, types).select("task_id", "account_number", "client_name")


def task_display_text_frame(t: Tables) -> DataFrame:
    return latest_tasks(t, "completion_date", "task_type_description").filter(F.col("completion_date").isNull()).select(
        "task_id", F.substring("task_type_description", 1, DISPLAY_TEXT_CHARS).alias("display_text"))


def task_row_numbers_frame(t: Tables, tenant: int = 1) -> DataFrame:
    open_ = latest_tasks(t, "completion_date", "tenant_id").filter(
        F.col("completion_date").isNull() & (F.col("tenant_id") == tenant))
    return assign_row_numbers(open_.select("task_id"), "task_id").select("task_id", "row_number")


def review_task_base_frame(t: Tables, tenant: int = 1) -> DataFrame:
    tasks = latest_tasks(t, "source", "tenant_id", "task_type_id", "task_type_description", "status_id", "status",
                         "completion_date", "updated_at").filter((F.col("source") == "review") & (F.col("tenant_id") == tenant))
    return tasks.select("task_id", "tenant_id", "task_type_id", "task_type_description", "status_id", "status",
                        F.col("completion_date").isNull().alias("is_open"), "updated_at")


def product_switch_tasks_frame(t: Tables) -> DataFrame:
    tasks = latest_tasks(t, "tenant_id", "source", "completion_date", "account_number", "rep_id").filter(
        (F.col("tenant_id") == 1) & F.col("source").isin(*SWITCH_SOURCES) & F.col("completion_date").isNull())
    return tasks.select("task_id", "source", F.lit(SWITCH_TASK_TYPE).alias("task_type_id"), "account_number",
                        "rep_id")


def shared_rep_expansion_frame(t: Tables) -> DataFrame:
    """Open tenant-1 tasks linked to every representative sharing the task rep's master code.

    reps has a fixed size, so the groups of two or more members are broadcast.
    """
    reps = t["reps"].select("rep_id", "master_id").distinct()
    sizes = reps.groupBy("master_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    members = reps.join(sizes, "master_id").select(F.col("master_id").alias("_m"),
                                                   F.col("rep_id").alias("member_rep_id"))
    task_master = reps.select(F.col("rep_id").alias("_t_rep"), F.col("master_id").alias("_t_master"))
    open_ = latest_tasks(t, "completion_date", "tenant_id", "rep_id").filter(
        F.col("completion_date").isNull() & (F.col("tenant_id") == 1))
    j = (open_.join(F.broadcast(task_master), open_["rep_id"] == F.col("_t_rep"))
         .join(F.broadcast(members), F.col("_t_master") == F.col("_m")))
    return j.select("task_id", F.col("_t_master").alias("shared_rep_id"), "member_rep_id").distinct()


# ---- lists ----------------------------------------------------------------------------------

OPEN_LIST_SCHEMA = (
    "row_number int, task_id bigint, tenant_id int, source string, task_type_id int, task_type_description string, "
    "task_category string, status_id int, status string, account_id bigint, account_number string, "
    "client_name string, branch_id string, rep_id string, rep_name string, supervisor_rep_id string, "
    "master_rep_id string, create_date timestamp_ntz, due_date timestamp_ntz, com_count int, communication_id bigint, "
    "com_status string, name1 string, name2 string, name3 string, name4 string, name5 string, name6 string, "
    "street_address1 string, street_address2 string, city string, state string, zip string, client_phone string, "
    "tax_id string, birth_date timestamp_ntz, is_ssn boolean, group_id bigint, customer_account_id bigint, "
    "account_name string, is_high_risk boolean, high_risk_conditions string, notes string, note_count int, "
    "requires_approval boolean, data_missing boolean, reason_for_coa_flag string, display_text string, "
    "approval_status string, own_task boolean"
)

COMPLETED_LIST_SCHEMA = (
    "row_number int, task_id bigint, tenant_id int, task_type_id int, task_type_description string, "
    "task_category string, status_id int, status string, account_id bigint, account_number string, "
    "client_name string, branch_id string, rep_id string, rep_name string, supervisor_rep_id string, "
    "create_date timestamp_ntz, due_date timestamp_ntz, completion_date timestamp_ntz, reviewed_by string, "
    "reviewer_name string, approval_status string, com_count int, communication_id bigint, com_status string, "
    "name1 string, name2 string, name3 string, name4 string, name5 string, name6 string, street_address1 string, "
    "street_address2 string, city string, state string, zip string, client_phone string, tax_id string, "
    "birth_date timestamp_ntz, is_ssn boolean, group_id bigint, customer_account_id bigint, account_name string, "
    "is_high_risk boolean, high_risk_conditions string, notes string, note_count int, data_missing boolean, "
    "reason_for_coa_flag string, own_task boolean"
)
# The published list also keeps the number that refreshed rows were numbered after.
REFRESHED_LIST_SCHEMA = COMPLETED_LIST_SCHEMA + ", numbered_after int"


def _conform(df: DataFrame, ddl: str) -> DataFrame:
    from custodia.operators.relational import conform

    return conform(df, ddl)


def open_task_rows(t: Tables, tenant: int) -> DataFrame:
    """Enriched open tasks of a tenant (without row numbers)."""
    check_tenant(tenant)
    tasks = latest_tasks(t).filter((F.col("tenant_id") == tenant) & F.col("completion_date").isNull())
    if tenant == 1:
        tasks = tasks.filter(F.col("source").isin("review", *SWITCH_SOURCES)).withColumn(
            "task_type_id", F.when(F.col("source").isin(*SWITCH_SOURCES), F.lit(SWITCH_TASK_TYPE))
            .otherwise(F.col("task_type_id")))
    else:
        tasks = tasks.filter(F.col("source") == "review")
    tasks = with_account_holders(tasks, t)
    notes = task_notes_frame(t)
    coa = task_coa_reasons_frame(t)
    tasks = tasks.join(notes, "task_id", "left").join(coa, "task_id", "left")
    if tenant == 1:
        risk = task_high_risk_frame(t)
        tasks = (tasks.join(task_communications_frame(t), "task_id", "left").join(risk, "task_id", "left")
                 .withColumn("com_count", F.coalesce(F.col("com_count"), F.lit(0)))
                 .withColumn("is_high_risk", F.coalesce(F.col("is_high_risk"), F.lit(False)))
                 .withColumn("requires_approval", requires_approval(F.col("is_high_risk"), True))
                 .withColumn("data_missing", data_missing()))
        tasks = with_supervisor_backfill(tasks, t).withColumn("approval_status", auto_approval(F.col("is_high_risk")))
    else:
        tasks = (tasks.withColumn("requires_approval", requires_approval(F.lit(False), False)))
        tasks = with_new_account_patch(tasks, t).withColumn(
            "display_text", F.substring("task_type_description", 1, DISPLAY_TEXT_CHARS))
    return tasks.withColumn("own_task", F.lit(None).cast("boolean"))


def completed_task_rows(t: Tables, tenant: int, before=None) -> DataFrame:
    """Enriched completed review tasks of a tenant (without row numbers).

    ``before`` builds the list as it stood before that time (task versions updated earlier only).
    """
    check_tenant(tenant)
    tasks = latest_tasks(t, before=before).filter((F.col("tenant_id") == tenant) & (F.col("source") == "review")
                                           & F.col("completion_date").isNotNull())
    tasks = with_account_holders(tasks, t)
    tasks = (tasks.join(task_notes_frame(t), "task_id", "left").join(task_coa_reasons_frame(t), "task_id", "left")
             .join(latest_approvals(t), "task_id", "left")
             .withColumn("approval_status", F.when(F.col("_has_approval"), F.col("approval_status"))
                         .otherwise(F.lit(DEFAULT_APPROVAL)))
             .drop("_has_approval"))
    if tenant == 1:
        tasks = (tasks.join(task_high_risk_frame(t), "task_id", "left").join(task_communications_frame(t), "task_id",
                                                                            "left")
                 .withColumn("com_count", F.coalesce(F.col("com_count"), F.lit(0)))
                 .withColumn("is_high_risk", F.coalesce(F.col("is_high_risk"), F.lit(False)))
                 .withColumn("data_missing", data_missing()))
    else:
        tasks = with_new_account_patch(tasks, t, types=(96,))
    return tasks.withColumn("own_task", F.lit(None).cast("boolean"))


def numbered(rows: DataFrame, ddl: str, start_after=0) -> DataFrame:
    """Rows numbered 1..n in task order (after ``start_after``), fitted to the list schema."""
    return _conform(assign_row_numbers(rows, "task_id", start_after), ddl)


# ---- description override -------------------------------------------------------------------

# Task families whose type descriptions do not explain the task, and the text shown instead, per tenant.
DESCRIPTION_OVERRIDES = {1: ("MFO", "MFO Review"), 3: ("MFO", "MFO Review")}


def task_description_override_frame(t: Tables, overrides: dict | None = None) -> DataFrame:
    """Current tasks with the description of one task family per tenant rewritten.

    ``overrides`` maps a tenant to (task_category, description); the mapping is a literal
    in the plan, so this is a projection of the latest task versions.
    """
    overrides = DESCRIPTION_OVERRIDES if overrides is None else overrides
    tasks = latest_tasks(t, "tenant_id", "task_type_id", "task_category", "task_type_description")
    hit = F.lit(False)
    text = F.lit(None).cast("string")
    for tenant, (category, description) in sorted(overrides.items()):
        match = (F.col("tenant_id") == tenant) & (F.upper(F.rtrim("task_category")) == category.upper())
        hit = hit | F.coalesce(match, F.lit(False))
        text = F.when(match, F.lit(description)).otherwise(text)
    return tasks.select("task_id", "tenant_id", "task_type_id", "task_category",
                        F.when(hit, text).otherwise(F.col("task_type_description")).alias("task_type_description"),
                        hit.alias("overridden"))


# ---- publishing -----------------------------------------------------------------------------

def _stamp_run(t: Tables, root: str, list_name: str, tenant: int, started) -> None:
    """Append one run-log row (list, tenant, start and end time) after a successful publish."""
    import datetime as _dt

    spark = t.spark
    row = [(list_name, int(tenant), started, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
    log = spark.createDataFrame(row, "list string, tenant_id int, started_at timestamp_ntz, ended_at timestamp_ntz")
    log.coalesce(1).write.mode("append").parquet(f"{root}/task_lists/run_log")


def _tenant_replaced(t: Tables, table_root: str, tenant: int, rows: DataFrame) -> DataFrame:
    """The published list with this tenant's rows replaced and other tenants' rows kept."""
    from custodia.sinks.tables import read_published

    previous = read_published(t.spark, table_root)
    merged = rows if previous is None else previous.filter(F.col("tenant_id") != tenant).unionByName(
        rows.select(*previous.columns))
    return merged.repartitionByRange("task_id")


def publish_open_list(t: Tables, tenant: int, root: str) -> DataFrame:
    """Build the open list of a tenant and publish it with its side tables; returns that tenant's rows.

    All tables are written before readers are switched to any of them, the list last.
    """
    import datetime as _dt

    from custodia.sinks.tables import read_published, switch_readers, write_version

    check_tenant(tenant)
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    lists = f"{root}/task_lists"
    rows = numbered(open_task_rows(t, tenant), OPEN_LIST_SCHEMA)
    tables = {"open": _tenant_replaced(t, f"{lists}/open", tenant, rows)}
    if tenant == 1:
        tables = {"shared_reps": shared_rep_expansion_frame(t), "communication_status": communication_sync_frame(t)} | tables
    versions = {name: write_version(df, f"{lists}/{name}", sort_within=["task_id"]) for name, df in tables.items()}
    for name, version in versions.items():
        switch_readers(t.spark, f"{lists}/{name}", version, tables[name].schema)
    _stamp_run(t, root, "open", tenant, started)
    return read_published(t.spark, f"{lists}/open").filter(F.col("tenant_id") == tenant)


def publish_completed_list(t: Tables, tenant: int, root: str, before=None) -> DataFrame:
    """Build the completed list of a tenant (as of ``before`` when given) and publish it."""
    import datetime as _dt

    from custodia.sinks.parts import PART, publish_parts, with_part

    check_tenant(tenant)
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = numbered(completed_task_rows(t, tenant, before), REFRESHED_LIST_SCHEMA)
    table_root = f"{root}/task_lists/completed"
    merged = _tenant_replaced(t, table_root, tenant, with_part(rows, ["task_id"]))
    table = publish_parts(merged, table_root, sort_within=["task_id"])
    _stamp_run(t, root, "completed", tenant, started)
    return table.filter(F.col("tenant_id") == tenant).drop(PART)


def refresh_completed_items(t: Tables, tenant: int, items: DataFrame, root: str) -> DataFrame:
    """Rebuild the rows of ``items`` (task_ids) in the published completed list of a tenant.

    Rows of other tasks keep their values and row numbers. Rebuilt rows are numbered in task order
    after the greatest number so far, which they keep as ``numbered_after``. Running the same
    refresh again starts from that number and gives the same table. Items that are no longer
    completed drop out.
    """
    from custodia.sinks.parts import PART, replace_rows
    from custodia.sinks.tables import read_published

    check_tenant(tenant)
    table_root = f"{root}/task_lists/completed"
    previous = read_published(t.spark, table_root)
    if previous is None:
        previous = t.spark.createDataFrame([], REFRESHED_LIST_SCHEMA)
    previous = _conform(previous, REFRESHED_LIST_SCHEMA)
    keys = items.select("task_id").distinct()
    mine = previous.filter(F.col("tenant_id") == tenant)
    last = mine.agg(F.max("numbered_after")).scalar()
    # The list's rows of these items are exactly those of the last refresh: it is being repeated.
    items_here = mine.join(keys.withColumn("_item", F.lit(True)), "task_id", "left")
    differs = F.bool_or(F.col("_item").isNotNull() != F.coalesce(F.col("numbered_after") == last, F.lit(False)))
    top = items_here.agg(F.coalesce(F.when(~differs, last), F.max("row_number"), F.lit(0)).alias("numbered_after"))
    rebuilt = completed_task_rows(t, tenant).join(keys, "task_id", "left_semi")
    rebuilt = _numbered_after(rebuilt, top)
    touched = keys.withColumn("tenant_id", F.lit(tenant))
    table = replace_rows(touched, rebuilt, table_root, ["tenant_id", "task_id"], by=["task_id"], sort_within=["task_id"])
    return table.filter(F.col("tenant_id") == tenant).drop(PART)


def _numbered_after(rows: DataFrame, top: DataFrame) -> DataFrame:
    """Rows numbered in task order after ``numbered_after``, the single value of ``top`` (a one-row frame)."""
    shifted = assign_row_numbers(rows, "task_id").join(F.broadcast(top), how="inner").withColumn(
        "row_number", (F.col("row_number") + F.col("numbered_after")).cast("int"))
    return _conform(shifted, REFRESHED_LIST_SCHEMA)


def publish_communication_statuses(t: Tables, root: str) -> DataFrame:
    """Write the statuses of auto-approved tasks' communications to the table that the open list keeps."""
    from custodia.sinks.tables import publish

    return publish(communication_sync_frame(t), f"{root}/task_lists/communication_status", sort_within=["task_id"])


def changed_items(t: Tables, since) -> DataFrame:
    """task_ids whose latest version was updated at or after ``since``."""
    return latest_tasks(t, "updated_at").filter(F.col("updated_at") >= ts(parse_date(since))).select("task_id")


def publish_supervisor_snapshot(t: Tables, root: str) -> DataFrame:
    """Replace the supervisor snapshot with the representative table, switching readers only on success."""
    from custodia.sinks.tables import publish

    cols = ["rep_id", "master_id", "manager_id", "dp_rep_id", "rep_type_code", "corr_bd", "supervisor_rep_type"]
    return publish(t["reps"].select(*cols), f"{root}/supervisor_snapshot")
