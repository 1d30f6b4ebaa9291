"""Lookup of a job function by its name across the job modules."""

from marquee.plans import analysis_jobs, catalogue_jobs, eval_jobs, model_jobs, pipelines, serving_jobs

MODULES = [catalogue_jobs, analysis_jobs, eval_jobs, serving_jobs, model_jobs, pipelines]
RENAMED = {"major_studio_flag": catalogue_jobs.major_studio_flag_job}


def job(name: str):
    if name in RENAMED:
        return RENAMED[name]
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
