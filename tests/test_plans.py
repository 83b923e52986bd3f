"""Physical-plan checks: filters reach the scan, columns are pruned, and no Python runs in scoring."""


from blogsift import catalog
from blogsift.operators import naive_bayes
from blogsift.plans import posts
from blogsift.sources.tables import TableFolder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tag_filter_is_pushed_to_the_scan(spark, small):
    text = plan(catalog.term_counts(spark, small))
    assert "PushedFilters: [IsNotNull(type), Not(In(type," in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(catalog.distinct_urls(spark, small))
    assert "ReadSchema: struct<url:string>" in text


def test_url_lookup_is_pushed_to_the_scan(spark, small):
    text = plan(catalog.tokens_for_url(spark, small))
    assert "EqualTo(url,https://blog.example.com/notice/1)" in text


def test_scoring_has_no_python_and_broadcasts_the_model(spark, small):
    t = TableFolder(spark, small)
    trained = posts.train_posts_nb(t.blog_registry, t.post_tokens, t.spam_tokens)
    scored = naive_bayes.predict_terms(posts.post_term_rows(t.post_tokens), ["url"], trained.model)
    text = plan(scored)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
    assert "Broadcast" in text


def test_scoring_aggregates_partially_before_the_shuffle(spark, small):
    t = TableFolder(spark, small)
    trained = posts.train_posts_nb(t.blog_registry, t.post_tokens, t.spam_tokens)
    text = plan(naive_bayes.predict_terms(posts.post_term_rows(t.post_tokens), ["url"], trained.model))
    assert "partial_sum" in text


def test_distinct_counts_use_two_level_aggregation(spark, small):
    text = plan(catalog.registry_summary(spark, small))
    assert "Expand" not in text


def _jobs_for(spark, group: str, run) -> int:
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_the_number_of_posts(spark, data_root):
    def train(path):
        t = TableFolder(spark, path)
        return lambda: posts.train_posts_nb(t.blog_registry, t.post_tokens, t.spam_tokens).confusion().collect()

    small_jobs = _jobs_for(spark, "train-small", train(f"{data_root}/sf0.001"))
    larger_jobs = _jobs_for(spark, "train-larger", train(f"{data_root}/sf0.01"))
    assert small_jobs == larger_jobs
