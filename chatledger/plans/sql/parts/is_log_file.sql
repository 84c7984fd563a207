-- Whether the path has three folders and ends in '.json'.
(len(string_split(file_path, '/')) = 4 AND ends_with(file_path, '.json'))
