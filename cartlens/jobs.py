"""Catalog of every job by name: ``JOBS[name](spark, source, **params)``."""

from __future__ import annotations

from cartlens.plans import (baskets, candidates, changes, customers, dashboard, departments, etl, features,
                            forecast_models, forecasting, orders, products, recommend,
                            quality, strategy)
from cartlens.sources import loaders

JOBS = {
    # loading, ETL and data quality
    "load_orders": loaders.load_orders,
    "load_order_items": loaders.load_order_items,
    "build_master_table": etl.build_master_table,
    "build_star_tables": etl.build_star_tables,
    "null_profile": quality.null_profile,
    "duplicate_item_rows": quality.duplicate_item_rows,
    "id_uniqueness_check": quality.id_uniqueness_check,
    "reordered_distribution": quality.reordered_distribution,
    "value_range_audit": quality.value_range_audit,
    "referential_integrity": quality.referential_integrity,
    "item_count_smoke": quality.item_count_smoke,
    "order_number_profile": quality.order_number_profile,
    # customers
    "build_customers_table": customers.build_customers_table,
    "customers_by_order_band": customers.customers_by_order_band,
    "basket_reorder_by_order_band": customers.basket_reorder_by_order_band,
    "top_repeat_customers": customers.top_repeat_customers,
    "order_gap_distribution": customers.order_gap_distribution,
    "customer_gap_bands": customers.customer_gap_bands,
    "customer_segments": customers.customer_segments,
    "customer_segments_bi": customers.customer_segments_bi,
    "products_per_customer_stats": customers.products_per_customer_stats,
    # orders
    "orders_by_time": orders.orders_by_time,
    "basket_size_stats": orders.basket_size_stats,
    "executive_kpis": orders.executive_kpis,
    "order_history": orders.order_history,
    # products
    "build_product_features": products.build_product_features,
    "top_products_by_volume": products.top_products_by_volume,
    "top_products_by_reach": products.top_products_by_reach,
    "top_reorder_products": products.top_reorder_products,
    "lowest_reorder_products": products.lowest_reorder_products,
    "product_quadrants": products.product_quadrants,
    "high_volume_high_reorder_products": products.high_volume_high_reorder_products,
    "product_opportunity_score": products.product_opportunity_score,
    "products_by_cart_band": products.products_by_cart_band,
    "reorder_by_cart_position": products.reorder_by_cart_position,
    "product_features_summary": products.product_features_summary,
    "repeat_products_per_customer": products.repeat_products_per_customer,
    "frequently_bought_together": products.frequently_bought_together,
    # departments and aisles
    "department_summary": departments.department_summary,
    "department_penetration": departments.department_penetration,
    "department_by_customer_maturity": departments.department_by_customer_maturity,
    "department_opportunity": departments.department_opportunity,
    "top_aisles": departments.top_aisles,
    # recommendation features and labels
    "customer_product_features": features.customer_product_features,
    "customer_history_features": features.customer_history_features,
    "customer_department_affinity": features.customer_department_affinity,
    "target_labels": features.target_labels,
    # recommendation candidates and coverage
    "hybrid_candidates": candidates.hybrid_candidates,
    "aisle_candidates": candidates.aisle_candidates,
    "copurchase_relations": candidates.copurchase_relations,
    "copurchase_candidates": candidates.copurchase_candidates,
    "candidate_coverage": candidates.candidate_coverage,
    "candidate_strategy_benchmark": candidates.candidate_strategy_benchmark,
    "new_product_targets": candidates.new_product_targets,
    "missed_targets": candidates.missed_targets,
    "missed_target_breakdown": candidates.missed_target_breakdown,
    "new_target_breakdown": candidates.new_target_breakdown,
    "prediction_points": forecasting.prediction_points,
    "temporal_holdout_split": forecasting.temporal_holdout_split,
    "rolling_behaviour_features": forecasting.rolling_behaviour_features,
    "basket_dynamics_features": forecasting.basket_dynamics_features,
    "forecast_baseline_metrics": forecasting.forecast_baseline_metrics,
    "order_likelihood_forecast": forecast_models.order_likelihood_forecast,
    "reorder_rate_forecast": forecast_models.reorder_rate_forecast,
    "basket_size_forecast": forecast_models.basket_size_forecast,
    "blend_weight_search": forecast_models.blend_weight_search,
    "build_customer_forecast_master": forecast_models.build_customer_forecast_master,
    "forecast_summary": forecast_models.forecast_summary,
    "forecast_comparison": forecast_models.forecast_comparison,
    "ranking_dataset": recommend.ranking_dataset,
    "inference_dataset": recommend.inference_dataset,
    "customer_split": recommend.customer_split,
    "negative_downsampling": recommend.negative_downsampling,
    "logistic_ranker": recommend.logistic_ranker,
    "boosted_ranker": recommend.boosted_ranker,
    "ranker_tuning": recommend.ranker_tuning,
    "popularity_ranking_metrics": recommend.popularity_ranking_metrics,
    "model_comparison": recommend.model_comparison,
    "build_recommendations": recommend.build_recommendations,
    "recommendation_summary": recommend.recommendation_summary,
    "positive_rate_diagnostics": recommend.positive_rate_diagnostics,
    # further reports
    "top_customers_by_orders": customers.top_customers_by_orders,
    "top_customers_by_reorder": customers.top_customers_by_reorder,
    "customer_extract": customers.customer_extract,
    "reorder_by_department": departments.reorder_by_department,
    "lower_volume_high_reorder_products": products.lower_volume_high_reorder_products,
    "department_product_performance": products.department_product_performance,
    "copurchase_depth_experiment": candidates.copurchase_depth_experiment,
    # baskets, coverage, drift, demand and extracts
    "customers_summary": customers.customers_summary,
    "segment_migration": customers.segment_migration,
    "similar_customers": customers.similar_customers,
    "strong_repeat_products": products.strong_repeat_products,
    "basket_rules": baskets.basket_rules,
    "due_for_reorder": baskets.due_for_reorder,
    "aisle_strategy_comparison": candidates.aisle_strategy_comparison,
    "discovery_product_lists": candidates.discovery_product_lists,
    "reorder_dynamics_features": forecasting.reorder_dynamics_features,
    "forecast_feature_drift": forecasting.forecast_feature_drift,
    "latest_point_holdout": forecasting.latest_point_holdout,
    "habit_change_features": forecasting.habit_change_features,
    "forecast_improvement": forecast_models.forecast_improvement,
    "forecast_variant_search": forecast_models.forecast_variant_search,
    "reorder_rate_tuning": forecast_models.reorder_rate_tuning,
    "next_order_demand": recommend.next_order_demand,
    "ranking_label_breakdown": recommend.ranking_label_breakdown,
    "ranking_feature_ranges": recommend.ranking_feature_ranges,
    "ranking_feature_guide": recommend.ranking_feature_guide,
    "retrain_forecasts_monthly": forecast_models.retrain_forecasts_monthly,
    "publish_dashboard_extracts": dashboard.publish_dashboard_extracts,
    "publish_customer_changes": changes.publish_customer_changes,
    # prescriptive strategy
    "recommendation_profile": strategy.recommendation_profile,
    "surrogate_segments_priority": strategy.surrogate_segments_priority,
    "next_best_action": strategy.next_best_action,
    "build_strategy_master": strategy.build_strategy_master,
    "strategy_distribution": strategy.strategy_distribution,
    "action_test_groups": strategy.action_test_groups,
}
