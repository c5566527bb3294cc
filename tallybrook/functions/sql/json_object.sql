CASE WHEN json_valid(<argument>) THEN CASE WHEN json_type(<argument>) = 'OBJECT' THEN (<argument>)::JSON END END
