"""Every ready-to-run job over the smallest tables, with its column names and types."""

import os

import pytest

from sellerpulse import jobs

ABT = (
    "snapshot_month:string,seller_city:string,seller_state:string,seller_id:bigint,"
    "last_sale_at:timestamp_ntz,revenue:double,order_count:bigint,avg_order_value:double,"
    "item_count:bigint,distinct_products:bigint,avg_item_price:double,churned:int"
)
FEATURES = (
    "snapshot_month:string,seller_id:bigint,last_sale_at:timestamp_ntz,revenue:double,"
    "order_count:bigint,avg_order_value:double,item_count:bigint,distinct_products:bigint,"
    "avg_item_price:double"
)
LEAVES = "leaf:string,depth:int,rows:bigint,churned_rows:bigint,churn_share:double"

SCHEMAS = {
    "filter_status": "order_id:bigint,order_status:string,order_approved_at:timestamp_ntz",
    "join_order_items": "order_id:bigint,order_approved_at:timestamp_ntz,item_order_id:bigint,seller_id:bigint,product_id:bigint,price:decimal(18,2)",
    "observation_window": "snapshot_month:string,order_id:bigint,order_approved_at:timestamp_ntz",
    "outcome_window": "snapshot_month:string,order_id:bigint,order_approved_at:timestamp_ntz",
    "join_snapshot_windows": "snapshot_month:string,order_id:bigint,item_order_id:bigint,seller_id:bigint,product_id:bigint,price:decimal(18,2),in_observation:boolean,in_outcome:boolean",
    "seller_month_activity": "seller_id:bigint,month:string,last_sale_at:timestamp_ntz,revenue:double,item_rows:bigint,items_with_product:bigint,orders:bigint",
    "seller_features": FEATURES,
    "active_sellers": "snapshot_month:string,seller_id:bigint",
    "join_future_activity": "snapshot_month:string,seller_id:bigint,active_later:boolean",
    "churn_label": "snapshot_month:string,seller_id:bigint,churned:int",
    "join_seller_location": "snapshot_month:string,seller_id:bigint,seller_city:string,seller_state:string",
    "churn_slice_entry": "seller_id:bigint,churned:int",
    "build_abt": ABT,
    "stack_snapshots": ABT,
    "abt_closed_snapshots": ABT,
    "abt_summary": "snapshot_month:string,rows:bigint,churned_rows:bigint,null_seller_rows:bigint,order_count_sum:bigint,item_count_sum:bigint,distinct_products_sum:bigint,revenue_sum:double",
    "churn_rate_by_month": "snapshot_month:string,rows:bigint,churned_rows:bigint,churn_rate:double",
    "churn_rate_by_state": "snapshot_month:string,seller_state:string,rows:bigint,churned_rows:bigint,churn_rate:double",
    "feature_profile_by_month": "snapshot_month:string,feature:string,filled:bigint,nulls:bigint,mean:double,min:double,max:double",
    "seller_churn_history": "seller_id:bigint,snapshots:bigint,churned_snapshots:bigint,first_month:string,last_month:string",
    "seller_feature_trend": "snapshot_month:string,seller_id:bigint,previous_month:string,revenue:double,revenue_change:double,order_count:bigint,order_count_change:bigint,churned:int",
    "preview": ABT,
    "max_snapshot": "snapshot_month:string,rows:bigint",
    "latest_snapshot": ABT,
    "earlier_snapshots": ABT,
    "exclude_columns": "feature:string,position:int",
    "features_by_type": "feature:string,kind:string",
    "approx_seller_features": FEATURES,
    "approx_active_sellers": "snapshot_month:string,observed_sellers:bigint,active_sellers:bigint",
    "approx_revenue_quantiles": "snapshot_month:string,n:bigint,p25:double,p50:double,p75:double,p90:double,p99:double",
    "table_scan": ABT,
    "sink_append": ABT,
    "sink_replace": "snapshot_month:string,seller_id:bigint,churn_score:double",
    "rebuild_abt_months": ABT,
    "score_churn": "snapshot_month:string,seller_id:bigint,split:string,churn_score:double",
    "accuracy_by_split": "split:string,rows:bigint,correct:bigint,accuracy:double",
    "top_features": "rank:int,feature:string,importance:double",
    "top_churn_risk_sellers": "rank:int,seller_id:bigint,churn_score:double",
    "churn_score_calibration": "snapshot_month:string,split:string,rows:bigint,mean_score:double,churn_rate:double",
    "train_test_split": "snapshot_month:string,seller_id:bigint,churned:int,split:string",
    "feature_matrix": "snapshot_month:string,seller_id:bigint,features:array<double>,label:int",
    "fit_tree_bounded": LEAVES,
    "fit_tree_full": LEAVES,
    "predict_probability": "snapshot_month:string,seller_id:bigint,churn_score:double,stay_score:double",
    "predict_class": "snapshot_month:string,seller_id:bigint,churn_score:double,predicted:int",
    "feature_importances": "feature:string,importance:double",
    "confusion_matrix": "actual:int,predicted:int,count:bigint",
    "diagnose_tree": "actual:int,predicted:int,count:bigint",
    "clean_sales": "order_id:bigint,order_item_id:int,seller_id:bigint,product_id:bigint,price:decimal(18,2),freight_value:decimal(18,2),order_status:string,order_approved_at:timestamp_ntz,problem:string",
    "clean_sellers": "seller_id:bigint,seller_zip_code_prefix:int,seller_city:string,seller_state:string,conflicts:int,register_rows:bigint",
    "snapshot_calendar": "snapshot_month:string,observation_start:timestamp_ntz,observation_end:timestamp_ntz,outcome_end:timestamp_ntz,closed:boolean",
    "seller_cohort_retention": "cohort_month:string,months_since:int,cohort_sellers:bigint,active_sellers:bigint,retention:double",
    "seller_service_features": "snapshot_month:string,seller_id:bigint,orders:bigint,late_orders:bigint,avg_delivery_days:double,freight:double,buyers:bigint,repeat_buyers:bigint",
    "delivery_by_route": "from_state:string,to_state:string,orders:bigint,late_orders:bigint,median_days:double,p90_days:double,freight:double",
    "forecast_churn": "snapshot_month:string,seller_id:bigint,churn_score:double,predicted:int",
    "tune_churn_tree": "max_depth:int,rows:bigint,correct:bigint,accuracy:double,chosen:boolean",
    "explain_churn_scores": "snapshot_month:string,seller_id:bigint,feature:string,value:double,base_score:double,contribution:double,churn_score:double",
}


def test_every_job_is_listed():
    public = {n for n, f in vars(jobs).items() if callable(f) and not n.startswith("_") and f.__module__ == jobs.__name__}
    assert public == set(SCHEMAS)


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_runs_with_its_schema(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    got = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
    df.collect()
